SELECT scope::BIGINT AS facility_id, * EXCLUDE (scope)
FROM yearly_summaries WHERE scope NOT IN ('all', 'focus')
