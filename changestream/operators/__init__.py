"""DataFrame operators: decode, encode, state, balanced per-key scans, reports, inspection, schemas, capture, quality."""
