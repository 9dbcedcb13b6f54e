SELECT table_name, date_trunc('month', start_time)::DATE AS month_start, count(*) AS loads,
       count(*) FILTER (status = 'completed') AS completed_loads,
       count(*) FILTER (status = 'error') AS failed_loads,
       count(*) FILTER (status = 'started') AS unfinished_loads,
       coalesce(sum(rows_loaded) FILTER (status = 'completed'), 0)::BIGINT AS rows_loaded,
       avg(epoch_us(end_time) - epoch_us(start_time)) FILTER (status = 'completed') / 1e6 AS mean_seconds,
       max(epoch_us(end_time) - epoch_us(start_time)) FILTER (status = 'completed') / 1e6 AS max_seconds,
       first(error_message ORDER BY start_time DESC, id DESC) FILTER (status = 'error') AS last_error
FROM load_log GROUP BY table_name, month_start
