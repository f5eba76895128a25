-- uses: complete_resources, dim_media
SELECT * FROM complete_resources SEMI JOIN dim_media USING (media_id)
