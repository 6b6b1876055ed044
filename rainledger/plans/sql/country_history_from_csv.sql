WITH observations AS ${observation_csv_ingest}
SELECT * FROM ${full_name_history}
