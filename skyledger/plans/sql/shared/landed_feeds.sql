-- Feed responses in the shape of feed documents.
SELECT *, map_from_entries(list_transform(
           json_keys(doc -> 'near_earth_objects'),
           lambda k: {key: k, value: from_json(json_extract(doc, '/near_earth_objects/' || k), '[{
               "id": "VARCHAR", "name": "VARCHAR", "absolute_magnitude_h": "VARCHAR",
               "is_potentially_hazardous_asteroid": "VARCHAR",
               "estimated_diameter": {"kilometers": {
                   "estimated_diameter_min": "VARCHAR", "estimated_diameter_max": "VARCHAR"}},
               "close_approach_data": [{
                   "close_approach_date_full": "VARCHAR",
                   "relative_velocity": {"kilometers_per_second": "VARCHAR"},
                   "miss_distance": {"kilometers": "VARCHAR"}}]}]')})) AS near_earth_objects
FROM {{shared/stamped}}
WHERE feed = 'approach'
