-- Rows, distinct requests, retries and late rows per client and UTC day of arrival.
SELECT client_id, day, rows, distinct_requests, rows - distinct_requests AS retries, late_rows FROM (
  SELECT client_id, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rows,
         count(DISTINCT request_id) AS distinct_requests,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600000000) AS late_rows
  FROM risk_requests GROUP BY client_id, CAST(timezone('UTC', received_at) AS DATE)
) ORDER BY day, rows DESC, client_id
