SELECT * EXCLUDE (file_time)
FROM typed_claims_transactions
WHERE claims_transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claims_transaction_id
    ORDER BY file_time DESC, claim_id DESC, charge_id DESC, patient_id DESC, type DESC, amount DESC, method DESC,
        from_date DESC, to_date DESC, place_of_service DESC, procedure_code DESC, modifier1 DESC,
        modifier2 DESC, diagnosisref1 DESC, diagnosisref2 DESC, diagnosisref3 DESC, diagnosisref4 DESC,
        units DESC, department_id DESC, notes DESC, unit_amount DESC, transfer_out_id DESC,
        transfer_type DESC, payments DESC, adjustments DESC, transfers DESC, outstanding DESC,
        appointment_id DESC, line_note DESC, patient_insurance_id DESC, fee_schedule_id DESC,
        provider_id DESC, supervising_provider_id DESC) = 1
