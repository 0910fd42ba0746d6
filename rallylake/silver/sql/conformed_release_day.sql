SELECT max(batch_month) AS release_date FROM ${accepted_batches}
