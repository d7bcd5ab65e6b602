"""Jobs for sampling, holdout splits, model comparison, training curves and the final prediction file."""
