SELECT * EXCLUDE (violations) FROM {{shared/conformed_approaches}} WHERE len(violations) = 0
