WITH entries AS (
    SELECT fetched_at AS collected_at, workspace_id, object_id AS application_id, category AS metric_category, e
    FROM {{history_entries}}
), metrics AS (
    SELECT * EXCLUDE (e), {{text: e | name}} AS entry_name, {{time: {{text: e | startTime}}}} AS start_time,
        {{time: {{text: e | endTime}}}} AS end_time, {{integer: e | duration}} AS duration_ms,
        {{text: e | sparkUser}} AS spark_user,
        if(json_exists(e, '$.completed'), {{flag: e | completed}}, false) AS completed
    FROM entries WHERE metric_category = 'Application'
    UNION ALL BY NAME
    SELECT * EXCLUDE (e), {{text: e | id}} AS executor_id, {{text: e | hostPort}} AS host_port,
        {{flag: e | isActive}} AS is_active, {{integer: e | rddBlocks}} AS rdd_blocks,
        {{integer: e | memoryUsed}} AS memory_used, {{integer: e | diskUsed}} AS disk_used,
        {{integer: e | totalCores}} AS total_cores, {{integer: e | maxTasks}} AS max_tasks,
        {{integer: e | totalTasks}} AS total_tasks, {{integer: e | activeTasks}} AS active_tasks,
        {{integer: e | completedTasks}} AS completed_tasks, {{integer: e | failedTasks}} AS failed_tasks
    FROM entries WHERE metric_category = 'Executor'
    UNION ALL BY NAME
    SELECT * EXCLUDE (e), {{integer: e | jobId}} AS job_id, {{text: e | name}} AS entry_name,
        {{text: e | status}} AS status, {{time: {{text: e | submissionTime}}}} AS start_time,
        {{time: {{text: e | completionTime}}}} AS end_time, {{integer: e | numTasks}} AS total_tasks,
        {{integer: e | numActiveTasks}} AS active_tasks, {{integer: e | numCompletedTasks}} AS completed_tasks,
        {{integer: e | numSkippedTasks}} AS skipped_tasks, {{integer: e | numFailedTasks}} AS failed_tasks
    FROM entries WHERE metric_category = 'Job'
)
SELECT collected_at, workspace_id, application_id, metric_category, entry_name, status, start_time, end_time,
    duration_ms, spark_user, completed, executor_id, host_port, is_active, rdd_blocks, memory_used, disk_used,
    total_cores, max_tasks, job_id, total_tasks, active_tasks, completed_tasks, skipped_tasks, failed_tasks
FROM metrics
