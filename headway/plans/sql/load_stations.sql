-- The station dimension, unchanged.
SELECT station, lat, lon FROM stations
