"""Linear models of fares and travel times: training, tuning, persistence and scoring."""
