-- Known spellings, trimmed and in lower case, and the city that each stands for.
FROM (
    VALUES ('cario', 'Cairo'), ('cairo', 'Cairo'),
           ('northsinai', 'North Sinai'), ('north  sinai', 'North Sinai'), ('sinai', 'North Sinai'),
           ('giza', 'Giza'), ('gizaa', 'Giza'), ('giiza', 'Giza'),
           ('alex', 'Alexandria'), ('alexandria', 'Alexandria'), ('alaxandria', 'Alexandria')
) aliases(spelling, city)
