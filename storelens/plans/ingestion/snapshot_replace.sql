-- uses: snapshot_manifest, behavior_facts
SELECT *, 'stored' AS origin
FROM stored_facts
ANTI JOIN (SELECT * FROM snapshot_manifest WHERE NOT truncation_risk AND NOT schema_mismatch)
     USING (store_id, snapshot_id, query_pack)
UNION ALL BY NAME
SELECT * EXCLUDE (raw_url), 'landed' AS origin FROM behavior_facts
