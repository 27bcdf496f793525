-- uses: upserts, record_tags
SELECT * FROM upserts JOIN record_tags ON content_id = md5_number(content)
