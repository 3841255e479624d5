"""Data products for the small company, which keeps its books in a desktop application and weekly spreadsheets."""
