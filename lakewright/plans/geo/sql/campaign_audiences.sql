-- uses: campaign_matches
SELECT campaign_id, device_id, count(*) AS event_count, count(DISTINCT cell_id) AS cell_count,
    list_sort(list_distinct(flatten(list(matched)))) AS matched_segments,
    min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM campaign_matches GROUP BY ALL
