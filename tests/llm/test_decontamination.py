from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.llm import jobs
from ordermill.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from ordermill.llm.simhash import WINDOW_WIDTHS, fingerprint_windows, with_block_keys
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_words, random_text, table, words

ITEMS_SCHEMA = "item_id long, text string"


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    rng = random.Random(0)
    hashes = [signed(rng.getrandbits(64)) for _ in range(70)]

    def simhash(window):
        votes = (
            2 * sum(h >> bit & 1 for h in window) > len(window) for bit in range(64)
        )
        return signed(sum(vote << bit for bit, vote in enumerate(votes)))

    hashes_df = table(spark, [(1, hashes), (2, [])], "id long, words array<long>")
    assert_same_rows(
        fingerprint_windows(hashes_df, WINDOW_WIDTHS, 3)
        .select("start", "width", "fingerprint")
        .collect(),
        [
            (n, w, simhash(hashes[n : n + w]))
            for w in WINDOW_WIDTHS
            for n in range(0, 71 - w, 3)
        ],
    )


@pytest.mark.parametrize("radius", [3, 7, 8])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    originals = [rng.getrandbits(64) for _ in range(300)]
    perturbed = [
        bits ^ sum(1 << n for n in rng.sample(range(64), radius)) for bits in originals
    ]
    left_df, right_df = (
        table(
            spark, enumerate(map(signed, fingerprints)), "pair long, fingerprint long"
        ).select("pair", "fingerprint", F.lit(11).alias("width"))
        for fingerprints in (originals, perturbed)
    )
    joined_df = with_block_keys(left_df).join(
        with_block_keys(right_df, radius), ["pair", "key"]
    )
    assert joined_df.select("pair").distinct().count() == 300


def test_matches_items_of_any_length_and_offset_across_multiple_passes(
    spark, documents
):
    items = {size: random_text(size, seed=size) for size in (12, 13, 25, 200)}
    cases = [(size, offset) for size in items for offset in range(4)]
    rows = [
        (
            n,
            f"{random_text(offset, 99)} «{items[size].upper().replace(' ', ',\n')}» {random_text(n % 2, 98)}",
        )
        for n, (size, offset) in enumerate(cases)
    ]
    rows += [
        (50, f"{random_text(200_000, 97)} {items[25]}"),
        (51, " ".join(sorted(items[25].split()))),
    ]
    matches_df = find_benchmark_matches(
        documents(rows), table(spark, items.items(), ITEMS_SCHEMA), windows_per_pass=100
    )
    expected = [(n, size, offset, 1.0) for n, (size, offset) in enumerate(cases)]
    assert_same_rows(matches_df.collect(), [*expected, (50, 25, 200_000, 1.0)])


def test_matches_edited_items_but_ignores_shared_template(spark, documents):
    template = random_text(40, seed=500)
    items = [(n, random_text(50, n)) for n in range(30)]
    items += [(n, f"{template} {random_text(5, n)}") for n in range(100, 120)]
    rows = [
        (n, " ".join([*words(9, 600), *replace_words(words(50, n), 1, n)]))
        for n in range(30)
    ]
    rows += [(98, f"{template} {random_text(5, 700)}"), (100, items[30][1])]
    matches = find_benchmark_matches(
        documents(rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert all(
        row.doc_id == row.item_id and row.similarity >= 45 / 51 for row in matches
    )
    assert len(matches) >= 29


def brute_force_similarities(
    texts: dict, items: dict, threshold: float
) -> dict[tuple[int, int], float]:
    """Score every passage and return the best similarity per (text, item) meeting `threshold`."""

    def shingles(tokens):
        return set(zip(tokens, tokens[1:], tokens[2:]))

    item_freq = Counter(s for item in items.values() for s in shingles(item))
    best = {}
    for item_id, item in items.items():
        item_shingles = shingles(item)
        total_weight = sum(1 / item_freq[s] for s in item_shingles)
        for doc_id, text in texts.items():
            if item_shingles & shingles(text):
                sizes = range(3, int((len(item) - 2) / threshold) + 3)
                passages = (
                    shingles(text[n : n + k]) for n in range(len(text)) for k in sizes
                )
                best[doc_id, item_id] = max(
                    sum(1 / item_freq[s] for s in item_shingles & passage)
                    / (total_weight + len(passage - item_shingles))
                    for passage in passages
                )
    return {
        pair: similarity for pair, similarity in best.items() if similarity >= threshold
    }


def test_edited_and_partial_quotes_match_brute_force(spark, documents):
    # The benchmark items and their perturbed quotes are synthetic.
    rng, texts = random.Random(0), {}
    items = {n: words(rng.randint(15, 25), n) for n in range(40)}
    items |= {n: words(rng.randint(40, 59), n) for n in range(40, 52)}
    items |= {n: words(12, 500) + words(12, n) for n in range(52, 60)}
    for n, item in items.items():
        edit_pos = rng.randrange(3, len(item) - 3)
        partial_len = len(item) * 3 // 4
        for quote in (
            replace_words(item, 1, n),
            replace_words(item, 2, n),
            item[:edit_pos] + item[edit_pos + 1 :],
            item[:edit_pos] + words(1 + n % 9, 600 + n) + item[edit_pos:],
            item[:edit_pos] + item[:partial_len],
            item[:partial_len],
            item[-partial_len:],
        ):
            doc_id = len(texts)
            texts[doc_id] = (
                words(doc_id % 5 * 7, 1000 + doc_id)
                + quote
                + words(doc_id % 3 * 9, 2000 + doc_id)
            )
    docs_df = documents((doc_id, " ".join(text)) for doc_id, text in texts.items())
    benchmark_df = table(
        spark,
        ((item_id, " ".join(item)) for item_id, item in items.items()),
        ITEMS_SCHEMA,
    )
    actual = {
        row[:2]: row.similarity
        for row in find_benchmark_matches(docs_df, benchmark_df).collect()
    }
    expected = brute_force_similarities(texts, items, 0.5)
    assert len(actual) == len(expected) > 350
    assert actual == pytest.approx(expected)


def test_matches_half_an_item_regardless_of_surrounding_text(spark, documents):
    item = words(60, 1)
    quotes = [item[:39], item[:31], item[15:46], item[-31:], item[:30]]
    rows = [
        (n, " ".join(words(70, 2) + quote + words(70, 3)))
        for n, quote in enumerate(quotes)
    ]
    matches_df = find_benchmark_matches(
        documents(rows), table(spark, [(7, " ".join(item))], ITEMS_SCHEMA)
    )
    assert_same_rows(
        matches_df.collect(),
        [(0, 7, 70, 37 / 58), *((n, 7, 70, 0.5) for n in (1, 2, 3))],
    )


def test_handles_edge_cases_and_duplicates_in_documents_and_benchmark(spark, documents):
    items = [
        (1, None),
        (2, "?!"),
        (3, "two words"),
        (3, "two words"),
        (None, "Two words."),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (None, "just two words"),
    ]
    docs_df = documents(rows)
    matches_df = find_benchmark_matches(docs_df, table(spark, items, ITEMS_SCHEMA))
    assert_same_rows(
        flag_contaminated(docs_df, matches_df).collect(),
        [(n, True, 2, 1.0) if n in (5, None) else (n, False, 0, 0.0) for n, _ in rows],
    )
    assert_same_rows(
        drop_contaminated(docs_df, matches_df).collect(),
        docs_df.where("doc_id != 5").collect(),
    )


def test_empty_benchmark_returns_no_matches(spark, documents):
    assert (
        find_benchmark_matches(
            documents([(1, "text")]), table(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        ids, texts = pq.read_table(f"{medium}/{table_name}.parquet").columns[:2]
        normalized = (
            " ".join(re.findall(r"[^\W_]+", text.lower())) for text in texts.to_pylist()
        )
        return dict(zip(ids.to_pylist(), normalized))

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(i in text for i in items)
    }
    flagged = (
        jobs.benchmark_contamination(spark, medium).where("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
