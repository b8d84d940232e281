SELECT * FROM both_profiles
