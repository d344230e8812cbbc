SELECT station_id, place, neighbour_id, distance_m FROM neighbours
