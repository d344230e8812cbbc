SELECT station_id, site_id, site_size FROM sites
