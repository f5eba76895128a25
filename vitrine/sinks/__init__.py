"""Writers for plain files, warehouse tables and relational databases."""
