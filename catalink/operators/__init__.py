"""DataFrame operators: cleaning, quality, rules, linking, search, cache, roll-up, statistics, lookups."""
