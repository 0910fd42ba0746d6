SELECT club_id, verdict, club_name, region_id, country, open_date, close_date FROM ${accepted_clubs}
UNION ALL BY NAME
SELECT club_id, verdict FROM ${judged_clubs} WHERE verdict <> 'ACCEPTED'
