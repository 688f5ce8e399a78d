-- Records still live at 2026-03-15T00:00:00Z.
SELECT * FROM kv_records WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-15 00:00:00+00'
