-- The default report on the stored fact is the experiment's readout.
FROM ${treatment_effect}
