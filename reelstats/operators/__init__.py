"""DataFrame operators: cleaning, catalogue, rating statistics, drop and flood detection."""
