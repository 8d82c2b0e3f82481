"""Matrix-factorisation recommendations: deterministic split, ALS fit, scoring and top-k lists."""
