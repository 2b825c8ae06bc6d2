SELECT calendar_date FROM spine
