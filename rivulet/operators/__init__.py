"""DataFrame operators: rules, rollups and keyed upserts."""
