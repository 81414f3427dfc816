SELECT question_id, question, coalesce(len(
  [k FOR k IN ['forecast', 'predict', 'projection', 'projected', 'project', 'future', 'next month',
    'next quarter', 'next year', 'next 6', 'next 3', 'next 12', 'upcoming', 'estimate', 'outlook', 'trend forward',
    'growth rate', 'expected', 'will be', 'anticipate', 'extrapolat'] IF contains(lower(question), k)]) > 0,
  false) AS is_forecast
FROM user_questions
