-- uses: fact_artifact
SELECT * FROM fact_artifact SEMI JOIN dim_media_resource USING (resources_id, media_id)
