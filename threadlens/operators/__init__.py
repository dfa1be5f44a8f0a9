"""DataFrame -> DataFrame operators: deduplication, running totals, ranks, profiles,
distributions, correlation, hypothesis tests and feature transforms."""
