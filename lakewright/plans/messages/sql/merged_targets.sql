-- uses: target_versions
SELECT * EXCLUDE (payload) FROM target_versions
