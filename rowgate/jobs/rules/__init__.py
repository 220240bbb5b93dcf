"""Jobs that apply validation rules to typed tables and evaluate rule effectiveness."""
