"""Analytics beyond the standard reports: students, trends, circulation and room demand."""
