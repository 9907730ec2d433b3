"""Writers for CSV reports, design-file folders and ZIP archives."""
