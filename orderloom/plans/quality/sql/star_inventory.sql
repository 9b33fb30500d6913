SELECT *,
       if(table_name = 'fact_order_items', NULL, (SELECT count(*) FROM ($fact_orphans) WHERE target = table_name))
           AS orphan_references
FROM ($table_sizes)
