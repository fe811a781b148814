"""Readers and writers: GeoPackage, GeoParquet, FlatGeobuf, GeoJSON, PMTiles, CSV and the catalogue."""
