from kickstand.llm.cli import main

main()
