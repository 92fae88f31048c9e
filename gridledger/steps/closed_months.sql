SELECT * EXCLUDE (carried_forward) FROM $extended_months WHERE NOT carried_forward
