-- uses: batch_merged_versions, widened_customers
SELECT customer_id, name, email, region, eff_from, eff_to, crnt_flag
FROM batch_merged_versions JOIN widened_customers USING (source_file, line_no)
