"""DataFrame-to-DataFrame operators over the staged hit table and its rollups."""
