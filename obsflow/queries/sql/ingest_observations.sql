SELECT station_id, obs_date, element, data_value, m_flag, q_flag, s_flag, obs_time FROM observations
