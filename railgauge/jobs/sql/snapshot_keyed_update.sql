SELECT * EXCLUDE (outcome) FROM {{snapshot_upsert}} WHERE outcome != 'inserted'
