"""Record linkage: match records that an exact join misses, and disambiguate those that it conflates."""
