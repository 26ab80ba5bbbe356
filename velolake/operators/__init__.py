"""DataFrame operators: contract checks, flattening, cleaning, versions,
merge, rollups, audits and sketches."""
