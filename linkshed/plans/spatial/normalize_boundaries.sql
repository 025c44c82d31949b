SELECT feature_id, loc_code, coalesce(locality, 'not found') AS locality, geom FROM localities
