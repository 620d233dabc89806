"""Analysis of harmonized loads: peaks, comparisons, calibration, sampling and ML models."""
