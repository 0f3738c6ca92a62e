-- uses: campaigns_due, campaign_audiences
SELECT campaign_id, if(error_message = '', 'SUCCESS', 'FAILED') AS status, error_message,
    coalesce(devices, 0) AS audience_devices, coalesce(matches, 0)::BIGINT AS matched_events,
    count(*) OVER () AS run_total, count(*) FILTER (error_message != '') OVER () AS run_failed,
    if(run_failed = 0, 'SUCCESS', 'PARTIAL_FAILURE') AS run_status
FROM campaigns_due
LEFT JOIN (
    SELECT campaign_id, count(*) AS devices, sum(event_count) AS matches FROM campaign_audiences GROUP BY ALL
) USING (campaign_id)
