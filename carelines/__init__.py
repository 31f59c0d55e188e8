"""Cohort, treatment pathway and comparative effectiveness studies on health records with Spark."""
