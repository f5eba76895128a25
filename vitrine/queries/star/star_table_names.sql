SELECT unnest([
    'dim_media', 'dim_media_resource', 'dim_physical_desc', 'dim_manufacturer', 'dim_setname',
    'dim_creditline', 'dim_notes', 'dim_invty_desc', 'fact_artifact'
]) AS table_name
