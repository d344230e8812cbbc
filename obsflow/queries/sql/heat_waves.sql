SELECT * FROM hot_spells
