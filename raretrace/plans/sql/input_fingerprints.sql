-- Whether each expected file has landed, and the SHA-256 of its content.
SELECT e.path, r.path IS NOT NULL AS exists, CASE WHEN r.path IS NOT NULL THEN sha256(r.content) END AS sha256
FROM (SELECT DISTINCT path FROM expected_files) e LEFT JOIN raw_files r ON e.path = r.path
