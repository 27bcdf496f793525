"""Deal rules: workbook cleaning, product tagging, and reports for rule authors."""
