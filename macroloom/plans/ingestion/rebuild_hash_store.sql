-- uses: content_hashes with series_values as hashed_values
SELECT owner AS series_id, n_rows, content_hash FROM content_hashes
