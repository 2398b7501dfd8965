SELECT dataset, batch_id, line_no, violation[1] AS column_name, violation[2] AS reason
FROM (SELECT *, unnest(violations) AS violation FROM {{shared/staged_fates}})
