"""Where rows come from and go to: input tables, delimited files and the warehouse."""

from starflow.sources.csv import csv_lookup_scan, csv_raw_scan, write_trip_csv
from starflow.sources.tables import InputTables, read_input
from starflow.sources.warehouse import TABLES, Warehouse

__all__ = ["InputTables", "TABLES", "Warehouse", "csv_lookup_scan", "csv_raw_scan", "read_input", "write_trip_csv"]
