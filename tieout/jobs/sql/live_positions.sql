-- The current version of every lot.
SELECT * FROM positions WHERE most_recent_ind = 'Y'
