"""Table specifications, the layered lake, the catalog and partner CSV files."""
