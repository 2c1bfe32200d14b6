TIMESTAMPTZ '2025-03-31 00:00:00+00'
