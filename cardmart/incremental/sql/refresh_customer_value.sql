SELECT * EXCLUDE (scope, value_rank) FROM scoped_values WHERE scope = 'current'
