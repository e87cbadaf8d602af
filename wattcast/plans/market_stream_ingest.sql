-- uses: load_normalize
-- The stored load readings after the stream upserted everything landed.
SELECT * FROM load_normalize
