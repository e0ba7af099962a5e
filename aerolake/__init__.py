"""Spark jobs for air-quality sensor fleets.

Readings from sensor boxes, radio packets, monitoring stations and weather
feeds are ingested, cleaned, calibrated and rolled up into hourly series,
roses, fleet health reports and alerts, all as DataFrame and Structured
Streaming plans.
"""
