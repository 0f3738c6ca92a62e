-- uses: decoded_messages, standard_routes
SELECT topic, target_table, scd_type, business_key_cols, is_active,
    count(msg_offset) AS message_count, max(msg_ts) AS latest_msg_ts
FROM standard_routes FULL JOIN decoded_messages USING (topic) GROUP BY ALL
