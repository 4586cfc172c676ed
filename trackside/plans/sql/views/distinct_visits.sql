SELECT DISTINCT * FROM timed_visits
