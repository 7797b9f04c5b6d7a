"""Writers for named files, line-delimited text, resumable journals and keyed tables."""
