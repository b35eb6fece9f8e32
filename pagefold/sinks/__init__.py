"""Writers: tables, per-window outputs, run reports and the shared scratch folder."""
