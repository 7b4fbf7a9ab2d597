SELECT * EXCLUDE (scope) FROM yearly_summaries WHERE scope = 'all'
